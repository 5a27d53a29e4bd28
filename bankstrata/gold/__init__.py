"""Gold tables and reports built from clean transactions."""
