"""Preparing text corpora for training language models.

Operators over tables of documents and web pages: near-duplicate detection,
toxicity and quality scores, benchmark decontamination, sequence packing,
main-text extraction, license scans, repeated-passage removal, fingerprints,
secret scans, fill-in-the-middle texts, collocations and groups by shingle overlap. Each module holds one operator with its own interface;
`queries` applies them to the tables of a base folder.
"""
