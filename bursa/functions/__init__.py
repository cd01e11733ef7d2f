"""Column builders shared by the operators: calendar keys, number parsing,
financial ratios, text helpers and the news extraction rules."""
