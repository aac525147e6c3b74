"""Column expressions for variant keys, genotypes, alleles, reads and labels."""
