"""Text corpus operators: preparing large document collections for language-model training."""
