"""Preparation of language-model training data: quality rules, near-duplicate
detection, secret scans, source mixing, packing, text extraction, scoring and
vector search, each as a Spark job over whole tables."""
