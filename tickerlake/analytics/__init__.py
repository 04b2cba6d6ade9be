"""Analytics on bars, dividends, companies and index membership, implemented as DataFrame transformations."""
