"""Extract artist names from event titles with a trained token tagger.

Each title's tokens are kept in an array until an output needs one row per token, so tokenisation,
labelling, feature extraction and tagging require no shuffle.
"""
