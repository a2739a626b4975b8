"""Lectern: reading packs for a public consultation, computed with Spark.

Citizens answer theme questionnaires; geography links their postal codes to
communes, districts and elected representatives.  Lectern loads those sources,
measures participation, draws reproducible quota samples of contributions for
every recipient (representatives, departments and postal codes) and renders one
reading document per recipient.  Every step is a DataFrame transformation over
all recipients at once.
"""

__all__ = ["session", "tables"]
