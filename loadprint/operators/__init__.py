"""DataFrame operators.

Most operators take *readings*: a DataFrame with columns ``seq`` (arrival order), ``unique_id``, ``ts``
(timezone-naive) and ``y``. Only ``y`` is nullable, and it is never NaN or infinite. ``loadprint.sources``
produces readings from raw tables.
"""
