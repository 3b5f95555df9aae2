"""Preparation of text corpora for training language models: quality rules,
near-duplicate removal, benchmark decontamination, language-model scoring,
personal data, URL rules, web archives and tokenisation, as Spark jobs."""
