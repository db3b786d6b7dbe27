"""Per-patient views for clinicians."""
