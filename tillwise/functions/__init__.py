"""Column expressions: calendar, customer attributes, currency conversion, tokens."""
