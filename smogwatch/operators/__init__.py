"""DataFrame -> DataFrame operators. Stateless ones serve batch and streaming alike."""
