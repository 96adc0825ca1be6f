"""Operators that prepare text for language-model training: quality, copies, contamination,
personal data, licences, language, token counts, packing, search and sharding."""
