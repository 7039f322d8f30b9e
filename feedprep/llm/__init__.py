"""Jobs that prepare text documents as training data for language models.

Each module holds one operator with its own interface (DataFrames in,
DataFrames out) and a ``*_job(spark, root)`` form that applies it to the raw
tables of a folder:

* ``quality``        -- adaptive quality thresholds per language and source
* ``languages``      -- language identification by nearest centroid
* ``fingerprints``   -- SimHash near-duplicate groups by pivot distance tables
* ``contamination``  -- benchmark passages found in documents, small edits included
* ``pseudonyms``     -- format-preserving pseudonyms for personal data
* ``packing``        -- documents packed into fixed-length token sequences
* ``token_files``    -- token ids in grammar-compressed files
* ``url_filter``     -- URL rules backed by a trained classifier
* ``context_tree``   -- text likelihood under a byte-level context tree
* ``licences``       -- licence notices recognised from their sentences
* ``vector_search``  -- exact search for the largest inner products
* ``filter_audit``   -- what text filters remove together, in every order
* ``source_audit``   -- how the sources of a language differ in their words

``encoder`` is shared by the two tokenising modules. Nothing else in the
library imports this package.
"""
