from aerosift.cli import main

raise SystemExit(main())
