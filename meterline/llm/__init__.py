"""Training-data operators: filter, deduplicate, mix, tokenize, pack and shard text corpora."""
