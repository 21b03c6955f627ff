"""tillroll: retail purchase data on Spark.

Profiles and cleans raw till exports, normalises them into customer, invoice, product and
invoice-line tables, checks keys and references before loading them all or nothing, and suggests
products by item-to-item cosine similarity for one customer, a batch of requests or everyone.
"""

__version__ = "0.1.0"
