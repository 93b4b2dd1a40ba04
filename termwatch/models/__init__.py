"""Machine learning counterparts to the program's manually defined rules, trained with Spark MLlib on all eligible learners.

The models validate the rules against outcomes and allow earlier intervention than the rules do. The caveat about access
and socioeconomic attributes in `termwatch.analytics` also applies here.
"""
