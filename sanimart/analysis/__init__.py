"""Analysis jobs covering sanitation, investment, hospital cost and care."""
