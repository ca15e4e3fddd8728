"""Prepare language model training data from a document corpus.

Filtering: ``quality_rules``, ``quality_classifier``, ``toxicity`` and ``licenses``. Deduplication:
``jaccard_join`` and ``embedding_dedup``. Dataset assembly: ``mixing``, ``chat``, ``token_counts`` and
``packing``. ``queries`` applies each one to a folder of tables. Nothing else in barcast imports this
package, so it and its extra dependencies are optional.
"""
