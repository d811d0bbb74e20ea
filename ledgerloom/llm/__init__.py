"""Training-data operators: packing, filtering, de-duplication and decontamination of documents.

Every operator takes DataFrames and returns DataFrames; ``jobs`` runs each one
over the tables of a data folder.

- ``packing``: documents to fixed-length token sequences of balanced cost.
- ``licenses``: texts and lines that are known licence texts.
- ``toxicity``: a factorization machine over hashed terms.
- ``contamination``: benchmark passages found through a positional index.
- ``web_archive``: metadata and plain-text records derived from web responses.
- ``repeated_spans``: byte spans repeated across documents, removed.
- ``language``: language by family, then by pairwise linear classifiers.
- ``near_duplicates``: documents of similar word shingles.
- ``quality``: text evidence combined with the record of a site and its sections.
- ``embeddings``: near-duplicate vectors by lattice hashing.
- ``spelling``: rare words next to a frequent one a letter away.
- ``token_counts``: exact token counts at every prefix of a text.
- ``hard_negatives``: vectors of other labels that are nearly as close as positives.

``text_blocks``, ``pair_blocks`` and ``components`` hold what several of them share.
"""
