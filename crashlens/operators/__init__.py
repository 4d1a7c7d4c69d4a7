"""DataFrame operators the analyses are built from: cleaning, ranking and pair counting."""
