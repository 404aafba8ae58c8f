"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any other columns) and a job ``<name>(spark, folder)`` that applies it to
``<folder>/documents.parquet``:

sharding         fixed virtual slots and a versioned slot-to-shard map
decontamination  documents that contain benchmark items
repeats          byte strings that the corpus has more than once
language_model   hierarchical Pitman-Yor model of words and their spelling
licenses         licence notices, exact phrases and near template matches
personal_data    e-mail, network, card and phone data, by pattern and tagger
toxicity         abusive terms, also misspelled, weighed by their context
packing          documents packed into sequences of a fixed token count
quality          rules that vote, weighed by how well they agree
near_duplicates  classes of documents with nearly the same text
manifest         a tree of digests that proves any one record
conversation_tree  the tree of beginnings that conversations share
chat             conversations as training texts, by a template
"""
