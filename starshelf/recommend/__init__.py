"""On-demand and precomputed recommendations of better-selling, better-rated or cheaper products."""
