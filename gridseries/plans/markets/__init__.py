"""Jobs that process market feeds: auctions, day-ahead prices, generation and acceptances."""
