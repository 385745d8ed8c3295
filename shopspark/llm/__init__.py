"""Preparation of text corpora for language-model training.

Each module holds one operator with its general interface and, at its end, the
job that applies it to the tables of a folder:

* ``quality_rules``   - thresholds learned per language and source
* ``language_id``     - nearest-centroid language identification
* ``near_duplicates`` - exact shingle-set similarity join and its components
* ``source_mix``      - mixing sources to target weights
* ``packing``         - packing token sequences
* ``fingerprints``    - sketches that list changed paragraphs
* ``url_filter``      - URL rules and a character language model
* ``token_files``     - compact token-id storage
* ``page_archive``    - content-addressed web archive
* ``license_scan``    - licence notices by template
* ``byte_pairs``      - byte-pair encoding and decoding by an index of pairs
* ``conversation_repair`` - cheapest repair of the order of turns
* ``filter_audit``    - what filters remove, in every order of applying them
"""
