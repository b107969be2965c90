"""2D distance joins. Points are rows with ``id``, ``x`` and ``y``.

An *anchor* is a reference point that distances are measured to, such as an app user.
"""
