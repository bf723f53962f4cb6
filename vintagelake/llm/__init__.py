"""Training-data preparation over document corpora: near-duplicate removal,
quality and toxicity scoring, source mixing, sharding, token counting,
sequence packing and web archives, each as a Spark job."""
