"""Readers and writers: the corpus, its manifest, saved step text and documents."""
