"""DataFrame-to-DataFrame transformations.

``slices``, ``running``, ``asof``, ``cooldown``, ``intervals``, ``markov`` and ``grid`` are generic utilities for
ordered data. The other modules apply them to robot records.
"""
