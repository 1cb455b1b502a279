"""The warehouse data model, defined as DataFrame transformations.

Nothing here persists data. The batch loads, streams and reports all build on these definitions,
so they cannot drift apart.
"""
