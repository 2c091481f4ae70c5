"""callscope: telecom usage analytics on Spark.

Parses the message feeds of a telecom operator (daytime calls, daytime charges and churn flags)
into typed columns and answers the usage questions a customer-analytics team asks of them:
calls left of a quota, churn counts, the mean charge and how charges fall into bands around a
mean. Every job is a Spark DataFrame plan, so the same transforms run on a batch table, on a
Structured Streaming source and on a cluster reading the full history of the topics.
"""

__version__ = "0.1.0"
