"""Full loads from CSV files through the landing and typed raw layers to a validated warehouse."""
