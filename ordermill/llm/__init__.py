"""Preparation of text corpora for training language models: deduplication, decontamination,
toxicity scores, licence scans, source mixing, chat formatting, token files and web archives."""
