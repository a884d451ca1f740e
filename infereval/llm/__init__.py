"""Training-data operators for large text corpora.

Each module holds one operator with its own interface (``DataFrame -> DataFrame``);
``jobs`` runs them over a folder of tables with production parameters:

* ``language_id``    -- language of a text, sparse logistic regression on character n-grams.
* ``toxicity``       -- toxicity score from averaged subword embeddings.
* ``mixing``         -- token budgets for domain / language / source trees.
* ``url_rules``      -- allow and block rules on hosts and paths, by a sorted sweep.
* ``packing``        -- fixed-length token sequences from whole documents.
* ``quality_ranking``-- quality scores learned from preference pairs.
* ``jaccard_join``   -- near copies by shingle sets, exact at a similarity threshold.
* ``line_labels``    -- content or boilerplate lines, and which documents to keep.
* ``language_model`` -- text log-probabilities from a backoff model of all n-grams.
* ``top_k``          -- exact largest inner products.
* ``page_wrappers``  -- article text of web pages, by templates inferred per host.
* ``target_sampling``-- documents drawn to resemble a target collection.
* ``vector_codes``   -- vectors as short codes of codebook entries.
"""
