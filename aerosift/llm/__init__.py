"""Operators that turn a text corpus into training data for language models.

| Module | Purpose |
| --- | --- |
| ``quality``, ``toxicity`` | score texts with classifiers trained on labelled examples |
| ``line_dedup``, ``simhash_dedup``, ``embedding_dedup`` | find duplicate lines, texts and vectors |
| ``multi_index`` | search for nearest neighbours |
| ``mixing``, ``sharding`` | sample sources by weight, and partition rows into shards |
| ``packing``, ``token_files`` | tokenise into fixed-length sequences, or into compact files |

``queries`` applies each of them to a folder of tables. Nothing else in the library imports this
package, so it can be left out of an installation.
"""
