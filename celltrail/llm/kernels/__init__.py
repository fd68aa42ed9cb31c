"""Array arithmetic on the bounded batches and buckets that the corpus operators hand to their tasks."""
