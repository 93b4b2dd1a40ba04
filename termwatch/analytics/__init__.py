"""Program analytics, implemented as DataFrame transformations.

Unless documented otherwise, `schools` and `students` are cleaned tables with one row per key, and learners are
attributed to their school on the roster, regardless of the school recorded on a session.

The risk scores use access and socioeconomic attributes. They are meant to direct more support, never less,
and need a privacy and fairness review before they are used on real learners.
"""
