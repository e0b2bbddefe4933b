"""Operations for preparing training text at scale: cleaning, deduplication, tokens and packing."""
