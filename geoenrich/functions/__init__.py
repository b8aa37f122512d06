"""Column expressions: text folding, code rules, person rules."""
