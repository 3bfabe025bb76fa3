"""Preparing training text for language models: de-duplication, filtering, mixing, encoding.

Every operator takes DataFrames and returns DataFrames; ``queries`` holds the jobs that run them
over a folder of tables.
"""
