"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator with a general interface; :mod:`meteoflow.llm.jobs`
applies them to the tables of a corpus folder.
"""
