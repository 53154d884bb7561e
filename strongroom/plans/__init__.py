"""Jobs that apply the operators to any declared vault and write the results to a store."""
