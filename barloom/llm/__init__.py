"""Text corpus preprocessing for language model training: identification, deduplication, filtering and encoding."""

from barloom.operators.workers import pickle_module_by_value

pickle_module_by_value(__name__)
