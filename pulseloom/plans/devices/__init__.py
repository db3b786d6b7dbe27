"""Device health and patient-device assignment."""
