"""The warehouse pipelines: customer dimension, product summary, sales fact and the nightly run."""
