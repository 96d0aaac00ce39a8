"""Table operators: resolvers, accounting sources, interfaces, costing, routing."""
