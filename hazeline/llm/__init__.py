"""Prepare text corpora for language-model training: filtering, deduplication, formatting and tokenization.

Nothing else in the library imports this package. Its operators follow these conventions:

- Each row is a separate document, even if its id is null or duplicated.
- Null text is treated as an empty string, and empty input produces an empty result with the usual schema.
- An operator that adds columns overwrites input columns of the same name and passes all others through.
"""
