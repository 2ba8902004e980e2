"""Column expressions: validity predicates, share weights and text normal forms."""
