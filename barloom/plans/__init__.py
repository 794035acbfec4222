"""End-to-end jobs that chain operators, write their results and can be rerun after an interruption."""
