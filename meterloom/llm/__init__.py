"""Text corpus preprocessing for language model training.

The operators take plain DataFrames and share no state with the meter-usage jobs. They select only the
columns they need, so extra input columns never affect the result or cause name collisions.
"""
