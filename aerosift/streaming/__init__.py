"""Structured Streaming jobs that keep warehouse tables current as raw rows arrive.

Ids never expire here and no row is too late, so nothing is watermarked. What must be remembered
per id lives in warehouse tables, which spill and rebalance like any other input.
"""
