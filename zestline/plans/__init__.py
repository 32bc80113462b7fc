"""Business logic as DataFrame compositions: cleaning rules, history, gold reports, analyses."""
