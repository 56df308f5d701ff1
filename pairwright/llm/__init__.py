"""Prepare a text corpus for language-model training.

Every operator takes and returns DataFrames, and ``jobs`` applies each to a directory of tables.

* Ingest: ``main_text`` extracts articles from pages, and ``language`` detects their language.
* Clean: ``quality`` drops low-quality text, ``jaccard_join`` finds near-duplicates, ``secret_scan`` redacts secrets.
* Audit: ``toxicity`` scores abusive content, and ``divergence`` compares vocabularies across sources.
* Search: ``whitening`` decorrelates vectors, ``collision_search`` is approximate, ``pivot_search`` is exact.
* Mix and pack: ``mixing`` weights the sources, ``length_buckets`` and ``best_fit`` pack token ids.

The rest of the library does not depend on this package.
"""
