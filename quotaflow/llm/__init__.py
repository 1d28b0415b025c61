"""Preparing text corpora for language-model training: token files, packing and
counts, near-duplicate and repeated-passage removal, benchmark decontamination,
personal data, web archives and quality scores."""
