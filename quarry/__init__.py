"""quarry: warehouse models built from flat staging order lines, on Spark.

Builds dimensions with dense surrogate keys, link tables, fact tables and a
typed property table; audits duplicates and conflicting spellings; checks
declared constraints before anything is written; and assembles two complete
order-warehouse models (a detail store and a dimension layer).
"""
