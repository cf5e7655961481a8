"""Reusable DataFrame operators.  They take column names as arguments and know nothing
about accidents; the pipeline in ``crashlake.plans`` configures them."""
