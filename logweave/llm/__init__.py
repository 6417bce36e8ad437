"""Preparing text for language-model training, as Spark jobs over whole tables.

Each module holds one operator with a general interface, and a function of
(spark, tables_dir) that applies it to the tables of a folder. Nothing outside this
subpackage imports it.

  byte_bpe       byte-level BPE encoding and decoding
  token_counts   token counts per text by compiled finite-state splitting
  packing        fixed-length training rows packed from tokenized documents
  quality        quality rules with thresholds adapted to each language and source
  near_dups      groups of near-duplicate documents (DartMinHash)
  repeats        passages that repeat across documents, removed byte-exactly
  decontaminate  training passages that contain benchmark items
  toxicity       toxicity scores learned from weak voters
  lm             n-gram language-model scores
  manifest       Merkle trees over a dataset, with a proof for every row
  phrases        words that belong together, by language
  language       the language of each text, by a small convolutional network
  archives       legacy ARC records rewritten as WARC files
"""
