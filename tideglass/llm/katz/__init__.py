"""Katz backoff language models over a full corpus, with no count cut-off or vocabulary limit.

Neither the model nor its vocabulary has to fit on one machine. The corpus is stored once, as
*blocks* of integer-encoded tokens, and the n-grams of each order are stored as *shards*. Both are
bucketed tables that are never reshuffled. Only packets are exchanged: a block sends each distinct
n-gram once, to be counted or looked up, and the shard responds in request order.

N-grams with the same context share a shard, except that frequent contexts are split across as many
shards as needed. :mod:`.model` defines the Spark jobs, :mod:`.blocks` and :mod:`.shards` implement
the per-task logic, and :mod:`.orders` holds the calculations shared by both.
"""
