"""Operators that turn a text corpus into training data for language models.

=================  ================================================================
``toxicity``       scores toxicity using a learned lexicon, misspellings and context
``exact``          removes exact duplicates using a persistent index
``simhash``        groups near-duplicate texts by SimHash Hamming distance
``embeddings``     groups near-duplicate vectors by cosine similarity
``repeats``        removes repeated passages, keeping the first occurrence
``likelihood``     scores texts with a subword unigram model
``bpe``            encodes and decodes text with byte-level BPE
``packing``        packs tokenised documents into fixed-length sequences
``sharding``       distributes documents across equal-sized shards
``chat``           renders a dialogue from each participant's perspective
``repair``         repairs malformed conversations with minimum-cost edits
``merkle``         computes a dataset's Merkle root and per-row inclusion proofs
``top_k``          runs exact top-k maximum inner product search
=================  ================================================================

A document table has the columns ``doc_id`` and ``text``. Unless an operator documents otherwise:

* null text is treated as an empty string, and a null ``doc_id`` has the lowest priority;
* texts are never truncated, regardless of length;
* duplicate ids are allowed, and every input row gets its own result;
* empty input produces an empty result with the same output schema;
* extra columns are ignored, regardless of name. Filters pass them through unchanged.

No other cabflow module imports this package.
"""
