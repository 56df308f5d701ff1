"""Schema definitions, readers, writers and the shared scratch folder."""
