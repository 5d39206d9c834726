"""Training-data operators: packing, quality rules, tokenizing, deduplication,
fingerprints, language-model scores, binary token files, toxicity and page text.

Each module holds one operator as a function from DataFrame to DataFrame.
``queries`` applies them to whole tables. Nothing outside this package
imports it.
"""
