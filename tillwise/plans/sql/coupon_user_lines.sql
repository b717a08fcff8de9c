-- uses: flagged_lines, redemption_profile
SELECT l.*, first_coupon_day, day_no - first_coupon_day AS days_after
FROM flagged_lines l
JOIN redemption_profile USING (household_key)
WHERE coupon_redemptions > 0
