"""Preparing text corpora for language-model training.

Each module is one operator with a general interface (DataFrames in, DataFrames out) and a
job of ``(spark, data_dir)`` that applies it to a whole table:

* ``exact_dedup``      -- equal texts, found behind a Bloom filter of repeated hashes;
* ``near_dedup``       -- nearly equal texts, by one-permutation MinHash;
* ``decontaminate``    -- passages of benchmark items inside training documents;
* ``sharding``         -- shards under a byte limit, by extendible hashing;
* ``packing``          -- fixed-length token sequences of neighbouring documents;
* ``token_counts``     -- token counts behind a cache of content digests;
* ``language_model``   -- n-gram model in compact tries, and the score of every document;
* ``url_filter``       -- rules and character models that accept or reject URLs;
* ``revisits``         -- web captures answered "not modified", filled from earlier ones;
* ``language_id``      -- language by compressed size;
* ``mixing``           -- training order of sources whose weights change over time;
* ``source_audit``     -- how far the sources of a language differ in their words;
* ``whitening``        -- embeddings turned into uncorrelated components.

Intermediate tables go to the shared folder that the session names in
``spark.checkpoint.dir``, so no step depends on one executor's disk or memory.
"""
