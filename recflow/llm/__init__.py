"""Operators that turn a raw text corpus into training data.

Quality, language and toxicity scoring, near-copy and repeated-passage
removal, benchmark decontamination, source mixing, sharding, chat formatting
and exact vector search.  Each module documents one operator; its ``*_job``
function applies it to the tables of a folder.
"""
