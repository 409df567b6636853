"""Training-data operators over text documents and embeddings."""
