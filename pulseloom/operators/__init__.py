"""DataFrame operators shared by the batch and streaming pipelines.

None of them requires all rows for one patient, device or node in a single task.
"""
