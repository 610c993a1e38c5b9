{_eligibility}
