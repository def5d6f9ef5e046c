"""Operations on text corpora: cleaning, matching, tokenising and archiving documents for training data."""
